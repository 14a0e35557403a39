"""Readers for input tables, raw text files and literal rows, all with explicit schemas."""
