"""Expressions and helpers: names, cells, markup, JSON, safe arithmetic and report labels."""
