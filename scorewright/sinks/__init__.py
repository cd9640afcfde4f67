"""Writers: JDBC append, rolling text files, versioned result tables."""
