-- Whether a text column of an event exceeds 256 bytes.
greatest(
    strlen(id), strlen(device_id), strlen(ip_address), strlen(user_id), strlen(uuid), strlen(event_type),
    strlen(platform), strlen(device_type), strlen(event_source), strlen(ep_questiontype), strlen(ep_screen),
    strlen(ep_label), strlen(user_email), strlen(meta_browser_user_agent), strlen(meta_page_origin),
    strlen(meta_page_path), strlen(meta_page_title), strlen(meta_page_url), strlen(meta_page_search)
) > 256
