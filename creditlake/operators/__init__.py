"""DataFrame-to-DataFrame operators: cleansing, versions, tiles, reports, governance."""
