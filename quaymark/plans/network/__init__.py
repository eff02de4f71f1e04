"""Graph analyses of port traffic: calls linked by transshipment, berth queues and ports linked by voyages."""
