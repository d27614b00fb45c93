"""Iterative graph algorithms on edge tables ``(source, target[, weight])``."""
