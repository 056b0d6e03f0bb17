"""Identity resolution: find duplicate customers and customers who share contact details."""
