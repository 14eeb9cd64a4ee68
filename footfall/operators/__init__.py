"""Core algorithms, implemented as DataFrame transformations independent of input paths."""
