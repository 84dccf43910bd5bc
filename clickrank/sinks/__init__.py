"""Sinks: the keyed wide-column cell tables where rankings are published."""
