"""Column expressions: parsing, text cleansing, calendar keys and money measures."""
