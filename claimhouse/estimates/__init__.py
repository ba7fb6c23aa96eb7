"""Approximate queries using small, mergeable sketches, for when exact results require a shuffle."""
