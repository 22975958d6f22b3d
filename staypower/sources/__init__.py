"""Readers and writers for raw exports, intermediate files, warehouses and incrementally loaded tables."""
