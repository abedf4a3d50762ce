"""Reports and exports over the typed product and product type tables."""
