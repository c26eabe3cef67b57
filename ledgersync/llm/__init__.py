"""Text corpus preprocessing for language model training.

``quality_rules``   low-quality document filtering with a learned decision list
``quality_ranker``  Bradley-Terry document ranking with a quantile cutoff
``language_model``  n-gram scoring with a log-frequency Bloom filter
``toxicity``        toxicity classification after normalizing leetspeak, spacing and repetition
``simhash``         near-duplicate clustering with a Gray-order index
``personal_data``   PII span detection by weak labeler voting
``mixing``          sampling rates that meet target source and domain weights
``bpe``             byte-pair encoding over a trie of distinct words, and decoding
``main_text``       main content extraction from web pages using a minimum cut
``inner_products``  exact top-k search over integer vectors
``queries``         queries that apply each operator to the tables in a directory

A corpus is a DataFrame with a BIGINT ``doc_id`` and a ``text`` column; null text is treated as
empty. Columns added by an operator overwrite input columns of the same name, and all other columns
pass through. Empty input produces empty output, and each trainer documents how it handles it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
