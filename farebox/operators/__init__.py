"""DataFrame -> DataFrame operators: conforming, cleaning, enrichment, audits, analyses, ad-hoc SQL."""
