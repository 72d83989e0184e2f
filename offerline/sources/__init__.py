"""Readers for landed responses and the relational store."""
