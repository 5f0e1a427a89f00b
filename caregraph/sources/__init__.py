"""Readers for health-record exports, and storage for the tables derived from them."""
