"""Named jobs bound to a folder of input tables, and the layer-building stages."""
