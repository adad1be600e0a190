"""Report plans: DataFrame-to-DataFrame functions built on prepared tickets."""
