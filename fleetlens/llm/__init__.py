"""Preparing training text at scale: cleaning, de-duplication, filtering, mixing and output formats."""
