"""Operators that prepare text corpora for language-model training.

Each module holds one operator over Spark DataFrames:

- ``byte_bpe``: byte-level BPE encoding and decoding;
- ``revisits``: "not modified" web-archive records resolved to the response they stand for;
- ``metric_tree``: exact top-k inner-product search through a metric tree;
- ``quality_rules``: quality filtering by rules that vote, weighed by weak supervision;
- ``toxic_passages``: toxic passages as maximum-scoring segments, and a document score;
- ``url_rules``: allow and block rules on hosts and paths;
- ``quality_classifier``: regularised quadratic discriminant on text statistics;
- ``near_duplicates``: near-copy groups through set-similarity sketches;
- ``packing``: documents packed into fixed-length token sequences;
- ``repeated_spans``: removal of long passages that occur more than once;
- ``repeated_windows``: removal of word passages that an earlier document has;
- ``periodic_runs``: stretches of words that repeat with a fixed period;
- ``hard_negatives``: vectors of other labels that score close below an anchor's positives.

``queries`` applies each of them to a folder of tables; ``documents``, ``text_arrays``,
``word_arrays`` and ``text_stats`` are shared helpers.
"""
