"""Relational building blocks of the warehouse."""
