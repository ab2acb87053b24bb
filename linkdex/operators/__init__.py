"""Table-level operators: corpus, graph, rank, index, search, ingest, sketches."""
