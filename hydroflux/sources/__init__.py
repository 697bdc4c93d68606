"""Landed tables, raw payload decoders and file sinks."""
