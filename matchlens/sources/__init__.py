"""Readers and writers of the stored tables (raw landings, decoded documents, validated tables)."""
