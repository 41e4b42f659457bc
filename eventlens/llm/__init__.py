"""Operators for preparing large text corpora: cleaning, matching, tokenizing and auditing."""
