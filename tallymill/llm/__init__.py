"""Text corpus preprocessing for language model training.

    html_text        main content extraction from web pages
    language         language identification from word and character features
    quality          quality probabilities from voting heuristic rules
    toxicity         toxicity classification that mitigates identity-term bias
    pii              detection of personal data, including obfuscated forms
    line_dedup       line-level deduplication across documents
    near_duplicates  near-duplicate document clustering
    mixing           document-level resampling to meet per-source target weights
    bpe              byte-level BPE encoding and decoding
    shards           token sequences sharded on disk in training order
    search           exact top-k search by inner product
    lexical_search   exact BM25 ranking for batches of text queries
    collocations     collocation (phrase) extraction
    queries          entry points that run these operators on the tables in an input directory

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise,
an operator preserves all input rows and columns and adds its result columns. An input column with
the same name as a result column is overwritten, and no other names are reserved. Null text is
treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
"""
