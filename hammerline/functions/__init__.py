"""Column-level rules: text folding, links, dates, JSON typing, page parsing."""
