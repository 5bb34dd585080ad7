"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees."""
