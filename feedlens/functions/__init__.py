"""Column-level functions: message codecs, text helpers and prediction formatting."""
