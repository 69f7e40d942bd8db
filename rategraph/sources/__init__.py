"""Typed loads of the raw tables, with quarantines for malformed lines, and text sinks."""

from rategraph.sources.edges import edges_quarantine, load_edges, parse_edge_lines, parse_edge_lines_lenient, read_edges
from rategraph.sources.generate import generate_ratings
from rategraph.sources.kv import (
    accepted_requests,
    explode_accepted,
    explode_requests,
    rejected_requests,
)
from rategraph.sources.labelings import read_labeling
from rategraph.sources.ratings import load_ratings, matrix_text, parse_rating_lines, ratings_quarantine, read_ratings
from rategraph.sources.tables import SCHEMAS, read_table
from rategraph.sources.text import read_lines, write_lines, write_table

__all__ = [
    "SCHEMAS",
    "accepted_requests",
    "edges_quarantine",
    "explode_accepted",
    "explode_requests",
    "generate_ratings",
    "load_edges",
    "load_ratings",
    "matrix_text",
    "parse_edge_lines",
    "parse_edge_lines_lenient",
    "parse_rating_lines",
    "ratings_quarantine",
    "read_edges",
    "read_labeling",
    "read_lines",
    "read_ratings",
    "read_table",
    "rejected_requests",
    "write_lines",
    "write_table",
]
