"""Operators for preparing language-model training data with Spark.

Modules:
  warc              web archives: writing, segment reassembly, chunked framing
  token_files       token ids in Simple-8b coded binary files
  chat              chat templates rendered turn by turn, spans and loss masks
  quality           document metrics and adaptive quality thresholds
  decontamination   documents holding passages of an evaluation set
  mixing            repetition rates that bring sources to target weights
  secret_scan       credentials, keys and signed tokens in texts
  sharding          balanced shards from a k-d tree over document metadata
  url_filter        host and path rules with a classifier for the rest
  near_duplicates   SimHash fingerprints, near-duplicate links and groups
  phrases           phrases whose words hold together, counted over repeated chunks
  containment       fingerprints that tell how much of one document another holds
  whitening         embeddings with uncorrelated components of equal spread
  jobs              each operator over a folder of Parquet tables
"""
