"""DataFrame -> DataFrame operators: cleaning, lexicon handling, keyword
enrichment, merges, reports and payload parsing."""
