"""Relational and analytical operators over DataFrames."""
