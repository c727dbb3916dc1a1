"""Readers for tables, topics, file trees and the schema registry."""
