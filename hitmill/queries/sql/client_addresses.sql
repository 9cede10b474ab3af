SELECT record_id, first_hop, hop_valid, client_ip FROM ${shared/located_requests}
