"""Readers of landed tables and raw payloads, and writers of published output."""
