"""Readers for the raw tables and their required and optional columns."""
