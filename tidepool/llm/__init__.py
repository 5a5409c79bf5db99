"""Jobs that turn a web-scale text corpus into language-model training data.

Every module holds one operator and the query that applies it to a table folder:

* ``topk_search``      - exact nearest vectors by inner product, with a uniform threshold
* ``language_id``      - language of a text by rank-order n-gram profiles
* ``prefix_counts``    - exact token count of every prefix of a text
* ``quality_rules``    - rule votes combined by an accuracy model into a quality probability
* ``toxicity``         - restores disguised words, then scores the text
* ``mixing``           - draws fixed-length blocks from sources by target weights
* ``near_duplicates``  - MinHash candidates, checked by odd sketches and full shingle sets
* ``packing``          - packs token ids into fixed-length sequences
* ``bitplanes``        - token ids in bit-plane-shuffled, compressed chunks
* ``filter_audit``     - what every order of a set of filters removes, from one pass over the corpus
* ``set_join``         - groups by exact shingle similarity, from signatures that miss no pair
* ``phrases``          - frequent phrases and how strongly their words belong together
* ``warc``             - metadata and plain-text records derived from web-archive responses

Vocabulary files of public tokenizers are read on the executors from the folder
that the environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""
