"""Reports and models over the medallion layers, implemented as DataFrame transformations."""
