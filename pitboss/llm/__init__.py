"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and runs on Spark at corpus scale:

* ``exact``          exact copies, found by a stateful stream of digests
* ``personal``       personal data, found by patterns and boosted trees
* ``simhash``        near copies, found by comparing 64-bit fingerprints in tiles
* ``substrings``     passages repeated across documents, found with FM-indexes
* ``toxicity``       toxic documents, scored by two Kneser-Ney language models
* ``quality``        document quality, scored by hashed logistic regression
* ``contamination``  benchmark passages in documents, found by winnowing
* ``packing``        training sequences of fixed length, filled by minimum bin slack
* ``language``       language identification by words, then character n-grams
* ``token_files``    token ids in flat binary files
* ``minhash``        near copies, found by SuperMinHash signatures and compared in full
* ``prefixes``       openings that conversations share, as a trie
* ``manifest``       a Merkle tree over all rows, with proofs

``jobs`` applies each of them to the tables of one data folder.
"""
