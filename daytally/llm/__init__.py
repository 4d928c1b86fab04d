"""Training-data operators: quality, packing, language, contamination, URLs,
duplicates, token files and web archives.  Nothing else in the library imports
this subpackage."""
