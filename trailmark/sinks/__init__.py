"""Writers: table appends, the bulk-load text format and GeoJSON collections."""
