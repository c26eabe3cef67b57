"""Test suite for ledgersync. ``TEST_DATA_DIR`` points to the directory of sample tables."""
