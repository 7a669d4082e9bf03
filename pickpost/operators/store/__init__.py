"""Operators on wide-column store cells: audits, zero filling, score cells and merges."""
