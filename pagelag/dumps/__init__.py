"""Parsing of SQL dumps and dump directory listings. Dumps are read as data and never executed."""
