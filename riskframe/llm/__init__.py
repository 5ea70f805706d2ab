"""Text corpus preprocessing for language model training.

Each operator has its own module:

* ``language``: language identification with unigram subword models, marginalized over all segmentations.
* ``exact_dedup``: exact deduplication by length, then prefix hash, then full hash.
* ``simhash``: near-duplicate detection with SimHash fingerprints and covering bit masks.
* ``lm_scoring``: probabilities under a hashed maximum-entropy language model.
* ``extraction``: main-content extraction from web pages, using a suffix array per host.
* ``token_counts``: token counting without materializing token ids.
* ``bpe``: byte-level BPE encoding by merge replay, and decoding.
* ``token_files``: token ids in frequency-ranked, variable-length binary shards.
* ``packing``: sequence packing with a configuration linear program.
* ``neighbours``: nearest-neighbour search with an inverted multi-index.

``queries`` applies each operator to the tables in a data directory.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, other columns are ignored regardless of name, null text is treated as empty, texts are never
truncated, every input row produces one output row even if its id is null or duplicated, and empty input
produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
