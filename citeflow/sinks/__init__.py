"""Writers that publish report datasets."""
