"""Readers and writers: tables, CSV files, uploads, form requests, model bundles and reports."""
