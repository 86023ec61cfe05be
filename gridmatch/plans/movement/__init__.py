"""Device location and movement analysis based on the raw readings feed."""
