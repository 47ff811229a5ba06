"""DataFrame -> DataFrame building blocks: windows, enrichment, rules, funnels, profiles."""
