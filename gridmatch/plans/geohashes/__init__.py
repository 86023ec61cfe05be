"""Table-level geohash jobs: encoding, decoding, density and load balancing."""
