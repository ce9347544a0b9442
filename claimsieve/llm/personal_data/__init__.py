"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

`patterns` defines strict patterns whose matches are always redacted. `candidates` generates possible PII spans,
`redaction` classifies them with boosted trees, and `examples` generates training data for the classifier.
"""
