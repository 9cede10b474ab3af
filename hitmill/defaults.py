"""Default rule lists. Production sites should maintain their own."""

# Extensions of static assets such as images, fonts, scripts and stylesheets.
# They have no leading dot, so they also match some page names; `find_suffix_false_positives` reports those.
STATIC_EXTENSIONS = tuple(
    "bmp class css eot gif ico jpeg jpg js otf png svg svgz swf ttf webmanifest webp woff woff2 xml".split()
)

# User-agent patterns for common bots, grouped by purpose. They are case-sensitive, and there
# is no catch-all such as "bot", which would also drop real devices.
BOT_SIGNATURES_BY_PURPOSE = {
    "search engines": (
        r"Applebot|Baiduspider|DuckDuckBot|MojeekBot|PetalBot|Qwantbot|SeznamBot|Sogou web spider|bingbot",
        r"AdsBot-Google|Google-InspectionTool|GoogleOther|Googlebot|Mediapartners-Google|Storebot-Google|^Google$",
        r"Daum(?:oa)?/\d|Yahoo! Slurp|Yandex(?:Bot|Images|Metrika|MobileBot)|Yeti/\d",
    ),
    "archives and model training": (
        r"Amazonbot|Bytespider|CCBot|Diffbot|GPTBot/\d|OAI-SearchBot|PerplexityBot|meta-externalagent",
        r"archive\.org_bot|heritrix|ia_archiver",
    ),
    "search optimisation": (
        r"AhrefsBot|BLEXBot|Barkrowler|DataForSeoBot|DotBot|MJ12bot|Screaming Frog SEO Spider|SemrushBot",
    ),
    "uptime and health checks": (
        r"Better Uptime Bot|Blackbox Exporter|Datadog/Synthetics|Pingdom|Site24x7|StatusCake|UptimeRobot",
        r"ELB-HealthChecker|GoogleHC/|Uptime-Kuma|check_http/|kube-probe/",
    ),
    "link previews": (
        r"Discordbot|LinkedInBot|Pinterestbot|Slackbot|TelegramBot|Twitterbot|facebookexternalhit|redditbot",
        r"(?<!HTC )\bButterfly/\d|^WhatsApp/\d",
    ),
    "feed readers": (r"Feedbin|Feedfetcher-Google|Feedly|NewsBlur|inoreader\.com",),
    "scanners and scraping kits": (
        r"CensysInspect|Nikto|Nmap Scripting Engine|Nutch|Scrapy/|WPScan|masscan|sqlmap|zgrab",
    ),
}

BOT_SIGNATURES = tuple(
    signature for group in BOT_SIGNATURES_BY_PURPOSE.values() for signature in group
)
