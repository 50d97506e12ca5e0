"""File I/O: storage formats, exports, parsing of incoming files and source schema mappings."""
