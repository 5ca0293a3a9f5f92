"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface (DataFrames in and
out, columns and thresholds as parameters) and a thin job of
``(spark, data_dir)`` that applies it to a whole input table.

========================  ====================================================
``url_filter``            allow and block rules for urls, by Bloom filter cascades
``decontaminate``         find and remove benchmark passages in training text
``quality_model``         document quality by attention over passages
``host_rules``            text rules per document, failure rates per host
``line_dedup``            drop lines that many documents share
``byte_pair``             byte-level BPE encoding and decoding
``language_id``           language of a text by string kernels
``simhash``               near-duplicate documents by SimHash fingerprints
``token_files``           token ids as Huffman-coded files
``personal_data``         find and redact personal data
``main_text``             the main text of web pages
``source_audit``          how far sources diverge in their words
``clustering``            exact clustering of embeddings
========================  ====================================================
"""
