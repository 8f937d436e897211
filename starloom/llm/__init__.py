"""Operators for preparing training text: tokens, near copies, decontamination, extraction, filters, search."""
