"""Operators that match saved searches to job postings and process the matches."""
