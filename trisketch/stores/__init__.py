"""Persistent tables for graphs, histograms and sketches."""
