"""Readers and validators that parse raw inputs into typed rows."""
