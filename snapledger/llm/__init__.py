"""Preparing text corpora for language-model training.

One module per operator; each takes a DataFrame of documents (``doc_id``, ``text``) and
returns a DataFrame that Spark computes in parallel:

* ``license_scan``     licence notices and SPDX expressions
* ``language_id``      language of a text
* ``pii``              personal data spans
* ``decontamination``  benchmark passages inside documents
* ``byte_bpe``         byte-level BPE encoding and decoding
* ``token_counts``     tokens per document
* ``exact_dedup``      identical texts
* ``toxicity``         toxicity scores
* ``near_dedup``       near copies
* ``substring_dedup``  passages repeated across documents
* ``sequence_packing``  documents packed into training sequences
* ``centroid_clustering``  k-means over embeddings
* ``importance_resampling``  documents drawn by likeness to a target collection

``corpus_queries`` runs each of them over a folder of tables.
"""
