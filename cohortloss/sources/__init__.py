"""Readers, validators and writers for panels, loan books, curve tables and plans."""
