"""Training-data operators: filtering, scoring, deduplicating, tokenising,
packing, sharding, searching and archiving a text corpus at cluster scale."""
