SELECT record_id, uri, coalesce(scheme, 'None') || '://' || coalesce(http_host, 'None') || uri AS url, path
FROM ${shared/located_requests}
