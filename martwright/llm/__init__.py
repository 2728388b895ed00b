"""Text corpus preprocessing for language model training.

``languages``         language identification using rank-order profiles
``exact_duplicates``  exact deduplication using collision-free block ids
``near_duplicates``   near-duplicate detection using circulant MinHash
``url_filter``        host and path rules, with a fallback classifier for undecided URLs
``secret_scan``       credential detection using patterns and a conditional random field
``license_scan``      license detection using ordered signature rules
``ngram_model``       perplexity scoring with a modified Kneser-Ney model
``byte_pairs``        byte-level BPE encoding and decoding
``packing``           training sequences that never cross document boundaries
``top_k``             exact inner-product search using MaxScore
``jobs``              jobs that apply these operators to the tables in a corpus directory

Nothing else in the library imports this package.
"""
