"""Readers and writers: input tables, CSV lines, request bodies, versioned layers, stored models."""
