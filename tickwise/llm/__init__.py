"""Text corpora for language-model training: cleaning, deduplicating, filtering, packing, sharding."""
