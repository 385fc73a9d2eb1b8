"""Readers and writers for the purchase tables."""

from rxledger.sources.tables import (
    clean_lines,
    purchase_lines,
    read_drug_catalog,
    read_feed_files,
    read_invoice_lines,
    read_trade_parties,
    table_path,
)

__all__ = ["clean_lines", "purchase_lines", "read_drug_catalog", "read_feed_files",
           "read_invoice_lines", "read_trade_parties", "table_path"]
