"""Sync accounting data with a CRM using Spark.

``functions``  column expressions: ledger numbers, prices, search terms
``operators``  DataFrame transformations: linking, auditing, syncing, searching, reporting
``learning``   suggestions learned from accounting data
``sources``    validating readers and atomic writers for files and SQL databases
``jobs``       restartable batch jobs from a source location to a target location
``streaming``  streaming versions of the jobs, driven by feeds
``plans``      predefined queries taking ``(spark, data_dir)``, with reference SQL for their results
``cli``        all of the above as commands of ``python -m ledgersync``
``llm``        corpus preprocessing for language models; optional and not used by the above
"""

__version__ = "0.1.0"
