"""Training-data operators: token files, near and exact duplicates, chat
formatting, sharding, packing, mixing, toxicity, fingerprints and URL rules."""
