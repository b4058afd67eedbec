"""Readers that turn file tables, directory trees and archives into messages."""
